"""Plans: checking a flow document and turning it into named tables and writes."""
