SELECT * FROM ticker_versions QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY ticker)
