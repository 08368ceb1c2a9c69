"""Models trained on the lists: expected scores, next-list forecasts and department imputation."""
