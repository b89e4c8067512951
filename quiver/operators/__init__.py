"""DataFrame-to-DataFrame operators over follow edges, events and accounts.

Every operator is lazy: it only builds a plan.  Actions happen in sinks,
jobs and the few operators documented as iterative.
"""
