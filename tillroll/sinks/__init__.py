"""Writers for report files and tables."""
