-- uses: enriched_records
SELECT * EXCLUDE (source, finite, usable, source_id)
FROM enriched_records WHERE source = 'archive'
