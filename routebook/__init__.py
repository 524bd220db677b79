"""Route-service analytics on Spark for scheduled, completed and missed customer visits."""

from routebook.operators.worksheet import build_worksheet
from routebook.run import Period, Run
from routebook.schemas import InputError
from routebook.session import build_session

__all__ = ["InputError", "Period", "Run", "build_session", "build_worksheet"]
