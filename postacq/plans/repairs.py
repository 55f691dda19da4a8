"""Repairs of hand-kept tables: spellings of practice names, deals of
scorecard sheets, and deals that several registers list."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postacq.functions.metrics import nan_to_null
from postacq.operators import scorecard as S
from postacq.session import ship_package
from postacq.sources.tables import DEAL_MEASURES

# Unicode's white space.
SPACE = "\t-\r \x85\xa0  -     　"


def plain_name(name: str) -> str:
    """A name without differences of case, spacing and Unicode composition."""
    lower = unicodedata.normalize("NFC", name).lower()
    return re.sub(f"[{SPACE}]+", " ", re.sub(f"^[{SPACE}]+|[{SPACE}]+$", "", lower))


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def panel_name_repairs(panel: DataFrame, name_map: DataFrame) -> DataFrame:
    """Panel names that the map lacks, with the mapped names that differ from
    them only by case, spacing or Unicode form, and these names' deals.

    ``lines`` counts all lines of a name.  Spark has no function for Unicode
    composition, so Python makes the plain form, once for each distinct name.
    """
    ship_package(panel.sparkSession, "postacq")
    mapped = name_map.dropna(subset=["name", "deal_id"]).select("name", "deal_id").distinct()
    listed = (panel.filter(F.col("name").isNotNull() & (F.col("name") != "TOTAL"))
              .groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
              .join(mapped, "name", "left_anti"))
    forms = (mapped.groupBy("name").agg(F.collect_set("deal_id").alias("deal_ids"))
             .groupBy(_plain("name").alias("form"))
             .agg(F.sort_array(F.collect_list("name")).alias("map_names"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("deal_ids")))).alias("deal_ids")))
    return (listed.withColumn("form", _plain("name")).join(forms, "form", "left")
            .select("name", "lines", F.coalesce("map_names", F.array().cast("array<string>")).alias("map_names"),
                    F.coalesce("deal_ids", F.array().cast("array<bigint>")).alias("deal_ids")))


def sheet_map_proposals(unmapped: DataFrame, cells: DataFrame, master: DataFrame) -> DataFrame:
    """Deals that agree with the date and the price on a practice sheet that
    the sheet map lacks; ``deal_id`` is set if there is exactly one."""
    date_at, price_at = ((F.col("row") == r) & (F.col("col") == c) for r, c in (S.DEAL_DATE_CELL, S.PRICE_CELL))
    typed = (cells.filter(date_at | price_at).groupBy("workbook", "sheet")
             .agg(F.max(F.when(date_at, F.col("date"))).alias("sheet_date"),
                  F.max(F.when(price_at, F.col("number"))).alias("sheet_price")))
    terms = (master.filter(F.col("deal_id").isNotNull())
             .groupBy(F.col("deal_date").alias("sheet_date"), F.col("total_consideration").alias("sheet_price"))
             .agg(F.sort_array(F.collect_set("deal_id")).alias("deal_ids")))
    found = (unmapped.select("workbook", "sheet").join(typed, ["workbook", "sheet"], "left")
             .join(terms, ["sheet_date", "sheet_price"], "left"))
    ids = F.coalesce("deal_ids", F.array().cast("array<bigint>"))
    return found.select("workbook", "sheet", "sheet_date", "sheet_price", ids.alias("deal_ids"),
                        F.when(F.size(ids) == 1, F.get(ids, 0)).alias("deal_id"))


TERMS = ["deal_date", "name", *DEAL_MEASURES]


def latest_entries(deal_terms: DataFrame, units_row: int = 1) -> DataFrame:
    """Each deal's last entry in each register, with the number of different
    ``entries`` that it has there.  NaN terms become null."""
    terms = F.struct("deal_date", F.col("practices").alias("name"), *[nan_to_null(F.col(c)).alias(c) for c in DEAL_MEASURES])
    return (deal_terms.filter(F.col("deal_id").isNotNull() & (F.col("src_row") != units_row))
            .groupBy("deal_id", "source_file")
            .agg(F.max("src_row").alias("src_row"), F.count_distinct("src_row").alias("entries"),
                 F.max_by(terms, "src_row").alias("terms")))


def current_deal_terms(latest: DataFrame) -> DataFrame:
    """One row per deal: how many entries and registers list it, whether the
    registers' last entries agree (``settled``), and the terms if they do."""
    deals = latest.groupBy("deal_id").agg(
        F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("registers"),
        F.min("terms").eqNullSafe(F.max("terms")).alias("settled"), F.min("terms").alias("terms"))
    return deals.select("deal_id", "entries", "registers", "settled",
                        *[F.when(F.col("settled"), F.col("terms")[c]).alias(c) for c in TERMS])


def set_aside_unsettled(deal_terms: DataFrame, path: str) -> DataFrame:
    """Write the last entries of deals on which registers disagree to a new
    Parquet table at ``path`` and return the current terms of all deals."""
    latest = latest_entries(deal_terms)
    current = current_deal_terms(latest)
    unsettled = current.filter(~F.col("settled")).select("deal_id")
    latest.join(unsettled, "deal_id", "left_semi").select("deal_id", "source_file", "src_row", "terms.*").write.parquet(path)
    return current
