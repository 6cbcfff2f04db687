"""Extract channels and videos from raw API responses, and report on crawl health."""
