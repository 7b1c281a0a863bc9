"""Reporting, ETL, forecasting and streaming jobs for a fund's ledger of purchases and redemptions."""

from tidebook.errors import NothingToTrainOn, SchemaMismatch, SourceChanged
from tidebook.periods import Period
from tidebook.sources.inputs import Inputs

__all__ = ["Inputs", "NothingToTrainOn", "Period", "SchemaMismatch", "SourceChanged"]
