"""Models trained on the cluster: language detection for texts or names, call duration and risk, and unknown languages."""
