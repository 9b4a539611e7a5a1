"""DataFrame-to-DataFrame operators of the port-call model."""
