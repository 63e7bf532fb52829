from millrace.llm.cli import main

main()
