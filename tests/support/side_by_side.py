"""Run a parametrised test's jobs concurrently, since they are mostly idle on small tables."""

from concurrent.futures import ThreadPoolExecutor

from streamgauge.plans.registry import all_jobs

PARALLEL_JOBS = 4


def run_jobs_in_parallel(request, spark, data_dir, settings=None):
    """Yield result futures keyed by job `name` for the selected tests using the calling fixture."""

    def run_job(name):
        session = spark.newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        return all_jobs()[name](session, data_dir).toArrow()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)
