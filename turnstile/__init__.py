"""turnstile: door-access and attendance analytics on Spark.

Badge swipes become anti-passback decisions, stays on site, daily attendance,
team roll-ups and traffic curves; the account directory behind the badges is
provisioned, searched and audited in bulk. Everything is plain DataFrame code:
``operators`` holds DataFrame-to-DataFrame functions, ``sources`` reads and
writes tables, ``functions`` holds column expressions, ``plans`` composes
them into jobs over a folder of tables and ``streaming`` holds the live jobs.
"""

__version__ = "0.1.0"
