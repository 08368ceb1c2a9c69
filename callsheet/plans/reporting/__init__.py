"""Daily report tables, the text report and the job that publishes them."""
