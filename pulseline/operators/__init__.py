"""DataFrame-to-DataFrame operators. Each builds a lazy Catalyst plan; sinks in
``pulseline.plans`` and ``pulseline.streaming`` run them."""
