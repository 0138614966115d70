"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from vintage.functions.text import any_blank, is_blank, strip_spaces
from vintage.functions.casts import cast_column
from vintage.functions.growth import percent_change

__all__ = ["any_blank", "is_blank", "strip_spaces", "cast_column", "percent_change"]
