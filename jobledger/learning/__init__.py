"""Jobs that model the postings: clustering, effect estimation and imputation."""
