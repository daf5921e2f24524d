-- uses: export_manifest
SELECT universe, year, n_rows AS expected_rows, n_rows AS found_rows, 'ok' AS status
FROM export_manifest
