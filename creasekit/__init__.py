"""creasekit: ball-by-ball cricket analytics on Apache Spark.

Raw match sheets and ball feeds are cleaned into two tables (matches and
enriched deliveries); batting, bowling, team, venue, rivalry and model
reports are DataFrame functions over them.
"""

__version__ = "0.1.0"
