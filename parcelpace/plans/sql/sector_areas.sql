-- Every sector with its area.
SELECT id, code, allowed, regexp_replace(code, '[0-9]', '', 'g') AS area
FROM location_sector
