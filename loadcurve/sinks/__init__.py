"""Writers: the month-partitioned cell table, reject tables and topics."""
