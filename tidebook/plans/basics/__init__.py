"""Individual steps of the larger jobs, each runnable on its own.

They are useful for ad hoc checks of a report or forecast, and they serve as worked examples of
the library's functions and operators.
"""
