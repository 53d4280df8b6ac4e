"""Analyses implemented as DataFrame transformations, with one package per subject area.

Each package has a ``queries`` module that runs its operators, with their default arguments, on a
folder of raw tables, and a ``sql`` folder with equivalent queries in plain SQL.
"""
