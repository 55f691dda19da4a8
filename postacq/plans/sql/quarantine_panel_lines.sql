-- uses: orphan_panel_names
SELECT p.*, o.reason FROM panel_lines p
JOIN orphan_panel_names o ON o.block = p.block AND o.name = p.name
