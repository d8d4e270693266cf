"""pitwall: a Spark warehouse and analytics library for motorsport race results.

Raw race tables are loaded into typed, constraint-checked tables, modelled into a star
schema with marts, audited with declarative data tests and queried by analyses and
dashboard reports, all as lazy DataFrame functions.
"""

__version__ = "0.1.0"
