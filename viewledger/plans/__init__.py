"""Jobs that read and write storage: extracts, loads, daily pipelines, maintenance, publishing."""
