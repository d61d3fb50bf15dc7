"""Generic DataFrame operators, independent of the accident domain: joins, numbering, statistics, geometry, graphs."""
