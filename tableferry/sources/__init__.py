"""Sources that expose tables as named streams and read message logs from text files."""
