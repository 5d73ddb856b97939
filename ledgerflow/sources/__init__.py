"""Reading and writing tables: detail extracts, landing files, the warehouse and JDBC."""
