"""Reading and writing: landed dumps, the landing store, gzip TSV files, versioned catalog tables and JDBC tables."""
