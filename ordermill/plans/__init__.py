"""Runnable jobs: each takes a session and a feed folder and returns a DataFrame.

Jobs that own a table write it to the session's table store (see
``ordermill.sources.store``) and return the table as read back.
"""
