"""Reference SQL of the reports, one ``<report>.sql`` file per report beside the code.

The statements run on any engine with standard SQL over tables registered as
``store_sales``, ``stores``, ``store_sales_text`` and ``store_text``, using the
standard parameters, and state exactly what each report returns. Tests run
them on an independent engine and compare.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement of the report ``name``. ``{other}`` in a statement stands for that of another report."""
    text = resources.files("starledger.plans").joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]{3,})\}", lambda m: reference_sql(m[1]), text)


def available() -> list[str]:
    """Names of all reports that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files("starledger.plans").iterdir() if p.name.endswith(".sql"))
