"""Jobs: each takes a Spark session and the folder holding the landing tables, reads what it
needs with the declared schemas, runs the operators and returns its result as a DataFrame.
Jobs that must store something write into a fresh warehouse database of their own."""
