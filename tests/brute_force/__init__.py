"""Row-by-row reference implementations of the JSON and graph jobs in plain Python."""
