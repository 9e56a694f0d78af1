"""Jobs: read the raw tables and run whole analyses, builds and refreshes."""
