"""Sources: the API response log, the paged HTTP API and files of the lake."""
