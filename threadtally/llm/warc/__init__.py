"""Write web pages as WARC files and read WARC files in parallel blocks."""
