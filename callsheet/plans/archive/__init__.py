"""Jobs for the archive of daily lists: change history, monitoring and table maintenance."""
