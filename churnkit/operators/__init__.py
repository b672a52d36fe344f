"""DataFrame operators over an activity log: cleaning, profiling, features,
behaviour, accounts, sampling and the feed."""
