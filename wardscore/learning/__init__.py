"""A calibrated RBF support-vector classifier, trained in a few passes over a table of any size.

MLlib's only support-vector machine is linear, outputs no probabilities and fits one model at a time. Here
the kernel is approximated with a fixed number of landmark rows (Williams and Seeger 2001), the weights are fitted
by Newton's method in the primal (Chapelle 2007), and margins are calibrated to probabilities with a sigmoid
(Platt 1999). Rows stay distributed across Spark partitions; tasks reduce them to fixed-size partial sums.
"""
