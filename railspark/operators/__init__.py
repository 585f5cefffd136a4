"""DataFrame-to-DataFrame operators over the rail tables and metric samples."""
