"""Fitted models and iterative analyses. Inputs are the mart's daily rows unless noted otherwise."""
