SELECT * EXCLUDE (dbt_scd_id, dbt_updated_at) FROM open_versions
