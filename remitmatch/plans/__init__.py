"""Composed jobs built from the operators."""

from remitmatch.plans.reconcile import Reconciler

__all__ = ["Reconciler"]
