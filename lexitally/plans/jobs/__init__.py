"""Jobs that write a folder of sorted, tab-separated count files."""
