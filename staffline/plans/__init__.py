"""One DataFrame function per report, search, audit or change.

Each function takes a table bundle (and parameters with the defaults the
services used) and returns a lazy DataFrame; nothing is collected.  Where a
query's result can be stated in SQL, the module keeps that SQL beside it as a
constant (``<NAME>_SQL``) over the raw tables, used by the tests as an
independent statement of the result.
"""

DEFAULT_AS_OF = "2026-03-09"
