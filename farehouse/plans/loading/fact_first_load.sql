-- Every green and yellow row as a fact row.
SELECT fact.* FROM trips
