-- Records of all writers, each once; ids stored as bytes count only if they are valid UTF-8.
SELECT DISTINCT id, data, note
FROM (
    SELECT id, data, CAST(NULL AS VARCHAR) AS note FROM kv_rows
    UNION ALL
    SELECT id, data, note FROM kv_rows_v2
    UNION ALL
    SELECT TRY(decode(id)), data, NULL FROM kv_rows_bin WHERE id IS NULL OR TRY(decode(id)) IS NOT NULL
)
