-- One keyless record per behaviour line for topic HotItem.
SELECT 'HotItem' AS topic, CAST(NULL AS BLOB) AS key, value FROM behavior_lines
