"""Forecasts of purchases and redemptions, and the jobs that evaluate and explain them."""
