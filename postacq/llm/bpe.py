"""Byte-pair encoding by forced boundaries, and decoding.

Two neighbouring bytes that no vocabulary entry contains side by side can
never end up inside one token, so a text may be cut between them.  A table of
all byte pairs in the vocabulary gives these cuts: at white space everywhere,
and between some letters, which splits words without end.  The fragments are
encoded independently, equal ones once for a batch, and joined.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from postacq.llm.common import pieces, prepare, text_buffers

# Encoded fragments that a worker remembers; when full, it keeps only those of
# the texts at hand.  Decimal IDs and decoded text take more memory than bytes.
CACHE_SIZE = 500_000
TEXT_CACHE_SIZE = 150_000

# Bytes of text that are encoded together.
PIECE = 1 << 19

# Words of more characters are cut inside too, and not remembered.
LONG = 64

_PLAIN = [c for c in map(chr, range(0x180)) if c != "İ"]

# The printable character that stands for each byte in a vocabulary.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
SYMBOLS = "".join(chr(b) if b in _SHOWN else chr(256 + _HIDDEN.index(b)) for b in range(256))

# The same, but blanks stay, as they stand between words.
_SPACED = SYMBOLS[:32] + " " + SYMBOLS[33:]

# Bytes with line ends and tabs turned into blanks.
_BLANKS = np.arange(256, dtype=np.uint8)
_BLANKS[list(b"\n\t\r")] = 32


def _class(kind: str) -> str:
    return "".join(re.escape(c) for c in _PLAIN if unicodedata.category(c)[0] == kind)


def _model(spec: dict, **options: str) -> models.BPE:
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
    return models.BPE(vocab=spec["model"]["vocab"], merges=merges, **options)


class FragmentEncoder:
    """Encodes texts exactly as ``tokenizers`` does with a JSON definition of
    a word-level BPE tokenizer: text normalised to NFC and lower case, split
    into letters, single digits and other signs, white space dropped, an
    end-of-word suffix on each word's last token.  Special tokens in a text
    are recognised, none are added.

    ``forms`` turns IDs and the bounds of the fragments among them into one
    value per fragment; these values are what ``encode`` returns.  The values
    of up to ``cache_size`` fragments are remembered.
    """

    def __init__(self, definition: str, forms: Callable[[np.ndarray, list[int]], list], cache_size: int = CACHE_SIZE):
        # Spark spreads the work over cores; more threads would compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        spec = json.loads(definition)
        self.forms, self.cache_size = forms, cache_size
        self.definition = definition
        # Without its model, which would take the memory of the next one again.
        whole = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        del whole
        self.suffix = spec["model"]["end_of_word_suffix"]
        vocab = spec["model"]["vocab"]
        # Splits at blanks only: its input has been normalised and cut before.
        self.words = Tokenizer(_model(spec, end_of_word_suffix=self.suffix))
        self.words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        # Whether an ID ends a word.
        self.closing = np.zeros(max(vocab.values()) + 1, bool)
        self.closing[[i for t, i in vocab.items() if t.endswith(self.suffix)]] = True
        if not self.suffix or any(c + self.suffix not in vocab for c in SYMBOLS):
            raise ValueError("this vocabulary cannot end a word with every byte")
        self.inside = self._pairs(vocab)
        if self.inside[list(b" \t\n\r")].any() or self.inside[:, list(b" \t\n\r")].any():
            raise ValueError("this vocabulary has tokens with white space inside")
        self.special = {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        # The tokenizer's word pattern, for characters below U+0180; line
        # ends are kept, as they stand between fragments.
        letters, digits = _class("L"), _class("N")
        self.split = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|\n|[^\t-\r \x85\xa0{letters}{digits}]+").findall
        self.unusual = re.compile(f"[^\x00-įı-ſ]|.{{{LONG + 1}}}", re.DOTALL).search
        self.known: dict[str, object] = {}
        self.long: list[str] = []

    def _pairs(self, vocab: dict[str, int]) -> np.ndarray:
        """Whether a token has the second byte just after the first."""
        byte_of = {c: b for b, c in enumerate(SYMBOLS)}
        inside = np.zeros((256, 256), bool)
        for token in vocab:
            word = [byte_of[c] for c in token.removesuffix(self.suffix)]
            inside[word[:-1], word[1:]] = True
        return inside

    @cached_property
    def inner(self) -> models.BPE:
        """For the parts of a long word before its last one.  Few texts need it."""
        return _model(json.loads(self.definition))

    def _long_word(self, word: str) -> list[int]:
        """IDs of a normalised word, cut at its forced boundaries."""
        data = np.frombuffer(word.encode(), np.uint8)
        cuts = [0, *(np.flatnonzero(~self.inside[data[:-1], data[1:]]) + 1).tolist(), len(data)]
        symbols = word.encode().decode("latin-1").translate(SYMBOLS)
        known: dict[str, list[int]] = {}
        ids: list[int] = []
        for start, end in pairwise(cuts[:-1]):
            part = symbols[start:end]
            if part not in known:
                known[part] = [t.id for t in self.inner.tokenize(part)]
            ids += known[part]
        return ids + [t.id for t in self.words.model.tokenize(symbols[cuts[-2]:])]

    def _unusual_ids(self, fragment: str) -> list[int]:
        """IDs of a fragment with long words or characters that need the
        tokenizer's own normaliser."""
        normal = self.normalizer.normalize_str(fragment)
        ids: list[int] = []
        for _, (start, end) in self.pre_tokenizer.pre_tokenize_str(normal):
            ids += self._long_word(normal[start:end])
        return ids

    def _learn(self, fragments: list[str]) -> dict[str, object]:
        """Encode distinct fragments that contain no line end or blank."""
        rest = set(filter(self.unusual, fragments))
        self.long = [f for f in rest if len(f) > LONG]
        usual = [f for f in fragments if f not in rest] if rest else fragments
        # Fragments share most of their words; each distinct one is encoded once.
        words = self.split("\n".join([*usual, ""]).lower())
        number = {w: i for i, w in enumerate(dict.fromkeys(["\n", *words]))}
        text = " ".join(number).encode().decode("latin-1").translate(_SPACED)
        ids = np.array(self.words.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        sizes = np.diff(np.flatnonzero(self.closing[ids]), prepend=-1)
        # The line end, which is the first word, has no IDs of its own.
        ids, sizes[0] = ids[sizes[0]:], 0
        order = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        ids, upto = gather(ids, sizes, order)
        out = dict(zip(usual, self.forms(ids, [0, *upto[order == 0].tolist()])))
        for fragment in rest:
            ids = np.array(self._unusual_ids(fragment), np.int64)
            out[fragment] = self.forms(ids, [0, len(ids)])[0]
        return out

    def _remember(self, fragments: set[str]) -> None:
        """Put the fragments into ``known``."""
        new = fragments - self.known.keys()
        if len(self.known) + len(new) > self.cache_size:
            # What these texts have is likely to come again.
            self.known = {f: self.known[f] for f in fragments - new}
        self.known.update(self._learn(list(new)))

    def _forget_long(self) -> None:
        for fragment in self.long:
            del self.known[fragment]
        self.long = []

    def encode(self, texts: list[str]) -> Iterator[list]:
        """For each text the forms of its fragments, in order."""
        parts = [self.special_split(t) if self.special and any(s in t for s in self.special) else [t] for t in texts]
        cut = [[p if p in self.special else p.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
                for p in ps] for ps in parts]
        self._remember(set().union(*(p for ps in cut for p in ps if isinstance(p, list))))
        for ps in cut:
            out: list = []
            for p in ps:
                if isinstance(p, str):
                    out += self.forms(np.array([self.special[p]]), [0, 1])
                else:
                    out += map(self.known.__getitem__, p)
            yield out
        self._forget_long()

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The IDs of all texts end to end and where each text ends among them.
        Needs an encoder whose forms are ``id_bytes``; a null counts as empty."""
        data, offsets = text_buffers(texts)
        if any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            rows = [b"".join(forms) for forms in self.encode([t or "" for t in texts.to_pylist()])]
            return np.frombuffer(b"".join(rows), "<u4"), np.cumsum([len(r) // 4 for r in rows])
        flat = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(_BLANKS[data]))
        cut = pc.split_pattern(flat, " ")
        each = cut.flatten().dictionary_encode()
        # One string for all is far quicker than one Arrow value each.
        every = pa.ListArray.from_arrays(pa.array([0, len(each.dictionary)], pa.int32()), each.dictionary)
        fragments = pc.binary_join(every, pa.scalar("\n", pa.large_string()))[0].as_py().split("\n") if len(each) else []
        self._remember(set(fragments))
        forms = list(map(self.known.__getitem__, fragments))
        self._forget_long()
        ids, upto = gather(np.frombuffer(b"".join(forms), "<u4"), np.fromiter(map(len, forms), np.int64, len(forms)) // 4,
                           each.indices.to_numpy())
        return ids, np.concatenate([[0], upto])[cut.offsets.to_numpy()[1:]]


def gather(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values``, which have these sizes, in another order, and where
    each ends there."""
    starts, size = np.cumsum(sizes) - sizes, sizes[order]
    upto = np.cumsum(size)
    return values[np.repeat(starts[order] - upto + size, size) + np.arange(size.sum())], upto


def id_bytes(ids: np.ndarray, bounds: list[int]) -> list[bytes]:
    """Fragments' IDs as little-endian unsigned 32-bit integers."""
    raw = ids.astype("<u4").tobytes()
    return [raw[4 * a:4 * b] for a, b in pairwise(bounds)]


def id_texts(ids: np.ndarray, bounds: list[int], tokens: list[str]) -> list[tuple[str, str]]:
    """Fragments' decimal IDs and decoded tokens, both joined by blanks."""
    numbers = list(map(str, ids.tolist()))
    words = list(map(tokens.__getitem__, ids.tolist()))
    return [(" ".join(numbers[a:b]), " ".join(words[a:b])) for a, b in pairwise(bounds)]


def token_texts(definition: str) -> list[str]:
    """The text of every ID, as decoding joins them.  Vocabularies with a
    decoder of their own are not supported."""
    spec = json.loads(definition)
    if spec.get("decoder"):
        raise ValueError("this tokenizer has a decoder of its own")
    texts = {i: t for t, i in spec["model"]["vocab"].items()} | {a["id"]: a["content"] for a in spec["added_tokens"]}
    return [texts.get(i, "") for i in range(max(texts) + 1)]


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> FragmentEncoder:
    """This worker's encoder to texts; later tasks use it again."""
    tokens = token_texts(definition)
    return FragmentEncoder(definition, lambda ids, bounds: id_texts(ids, bounds, tokens), TEXT_CACHE_SIZE)


@lru_cache(maxsize=2)
def byte_encoder(definition: str) -> FragmentEncoder:
    """This worker's encoder to little-endian 32-bit IDs."""
    return FragmentEncoder(definition, id_bytes)


def encode_decode(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode its IDs again.

    ``definition`` is the tokenizer's JSON text.  Returns one row per input
    row: the ID column, ``n_tokens``, ``ids`` (decimal, separated by blanks)
    and ``decoded``.  A null text counts as empty and has no tokens; repeated
    rows give repeated results; other columns are ignored.
    """
    prepare(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for batch in pieces(batches, "text", PIECE):
            counts, ids, decoded = [], [], []
            for forms in encoder.encode([t or "" for t in batch.column("text").to_pylist()]):
                forms = [f for f in forms if f[0]]
                ids.append(" ".join([f[0] for f in forms]))
                decoded.append(" ".join([f[1] for f in forms]))
                counts.append(ids[-1].count(" ") + 1 if forms else 0)
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                                   pa.array(decoded, pa.string())], ["id", "n_tokens", "ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"id {kind}, n_tokens long, ids string, decoded string")
    return encoded.withColumnRenamed("id", id_column)
