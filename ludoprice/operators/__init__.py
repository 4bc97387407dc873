"""DataFrame operators: matching, merges, queues, offers, reports and the cursor."""
