"""Writers: partitioned fact tables, snapshots, delimited reports and JDBC."""
