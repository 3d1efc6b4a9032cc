"""DataFrame-in, DataFrame-out operators of the delivery-duration jobs."""
