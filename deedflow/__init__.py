"""deedflow: Spark jobs over landed real-estate transaction feeds.

The feed arrives as releases of per-city sales files plus a manifest that
names each file's city.  The library parses the raw lines, tags them with
their city, decodes Chinese floor numerals and ROC (Minguo) calendar dates
with built-in Spark expressions, picks out sales in residential towers and
nests them into date-ordered city timelines that are published as sharded
JSON Lines files.  Every step is a DataFrame -> DataFrame function, so the
steps compose with ``DataFrame.transform`` and Catalyst plans them together.
"""

__all__ = ["schema"]
