"""Turn a cab fleet's monthly trip and fare files into audited, analysis-ready tables."""

from cabledger.feeds import FARES, TRIPS, Feed
from cabledger.plans.monthly_job import run_monthly_job
from cabledger.plans.publish import LossError
from cabledger.sources.landing import LandingError

__all__ = ["FARES", "TRIPS", "Feed", "LandingError", "LossError", "run_monthly_job"]
