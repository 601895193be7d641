"""DataFrame operators: filters, the latch, sliding windows, the cooldown,
reports and sketches."""
