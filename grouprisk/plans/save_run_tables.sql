SELECT DISTINCT ON (run_id, "round") run_id, "round", kind, feature_names, params, trained_at
FROM model_rounds
