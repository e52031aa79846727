"""Entry points that read the inputs, apply the plans and publish the results."""
