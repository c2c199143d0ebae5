"""Iterative algorithms on reply trees and graphs, using joins and aggregations with state saved between iterations."""
