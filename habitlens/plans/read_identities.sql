SELECT id, CASE WHEN json_valid(raw_app_meta_data) AND json_type(TRY_CAST(raw_app_meta_data AS JSON)) = 'OBJECT' THEN json_extract_string(raw_app_meta_data, '$.provider') END AS provider, created_at FROM auth_users
