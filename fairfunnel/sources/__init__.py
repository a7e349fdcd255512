"""Raw input readers and job output storage."""
