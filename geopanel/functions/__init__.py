"""Column expressions shared by the operators.

Everything here builds a :class:`pyspark.sql.Column` from built-in Spark
functions, so it runs inside whole-stage code generation on the executors.
"""

from geopanel.functions.codes import (code_concat, code_prefix, code_suffix,
                                      has_any_prefix, has_any_suffix,
                                      year_text)
from geopanel.functions.numeric import (is_number_text, parse_whole_number,
                                        ratio_whole, strict_whole_number)
from geopanel.functions.projection import (laea_point, project_geometry,
                                           ring_signed_area)
from geopanel.functions.quantiles import classify_by_limits

__all__ = [
    "code_concat", "code_prefix", "code_suffix", "has_any_prefix",
    "has_any_suffix", "year_text", "is_number_text",
    "parse_whole_number", "ratio_whole", "strict_whole_number", "laea_point",
    "project_geometry", "ring_signed_area", "classify_by_limits",
]
