SELECT * EXCLUDE (is_merged) FROM feature_versions WHERE is_merged
