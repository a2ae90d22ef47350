"""Column-level helpers: parameter-bag lookups, time arithmetic, text normalisation."""

from clickfold.functions.params import has_param, param, param_count, param_number, session_id

__all__ = ["has_param", "param", "param_count", "param_number", "session_id"]
