SELECT kind, missing_id FROM uncovered
