"""PySpark jobs for measurements, orders, citations, encrypted documents and multigraphs.

The package is organized in layers, each building on the previous ones:

* ``functions``: column expressions.
* ``sources``: readers, writers and stored tables.
* ``operators``: DataFrame transformations.
* ``jobs`` and ``streaming``: jobs that update stored tables or write files.
* ``plans``: predefined queries over a directory of Parquet tables.
"""

from millrace.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
