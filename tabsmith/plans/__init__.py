"""Whole jobs over the loan-application tables, built from the operators."""
