"""basketlens: food-affordability analytics on Apache Spark.

The library turns raw wage observations (``payroll``), weekly food-price
observations (``price``), their codebooks, and a world table of countries
with yearly economy figures into two stage tables and a set of result
tables:

* the wage-by-food fact table (yearly mean wage per industry joined to the
  yearly mean price of each food of the same year, with purchasing power),
* the European country-year macro table (GDP, gini, taxes, per-capita GDP,
  population size band),
* trend answers on top of them (first-versus-last changes, year-on-year
  growth, inflation ranking, price-minus-wage growth gap, GDP co-movement),
* and data-quality reports over the raw and stage tables.

Every job is a composition of DataFrame operations made of built-in Spark
expressions; see ``basketlens.jobs`` for the entry points.
"""

__version__ = "0.1.0"
